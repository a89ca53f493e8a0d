"""Encode and decode texts with a byte-pair merge list as a stream, in constant memory.

How far must an encoder look ahead before a token can no longer change? The
merge list itself answers that: :func:`sufficient_lookahead` follows every
chain of merges through which text to the right can undo a merge to the left.
The encoder keeps that many symbols back and emits all tokens before them, so
even a word of any length needs only a small buffer. Ordinary words are short
and repeat, and are remembered in a cache of bounded size.

The files read are those of the ``tokenizers`` library that state a BPE model
with word ends over byte symbols; ids and decoded texts equal that library's.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
_NO_MERGE = 1 << 60
_CACHED_ENTRIES = 500_000
_CACHED_LENGTH = 64
# Symbols taken into the buffer at a time, beside the lookahead.
_STRIDE = 1024
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Printable characters up to U+00FF need no normalization, and which of them are letters and numbers never changes.
_LATIN = re.compile("[!-~¡-ÿ]+")
_LATIN_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_LATIN_NUMBERS = "0-9²³¹¼-¾"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    out, spare = [], 0x100
    for byte in range(256):
        if byte in shown:
            out.append(chr(byte))
        else:
            out.append(chr(spare))
            spare += 1
    return out


_SYMBOLS = dict(enumerate(byte_symbols()))


def _length(token: str) -> int:
    return len(token.removesuffix(WORD_END))


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols beyond a token's end that can decide whether the token forms and stays.

    Merges are taken in rank order. ``inside[t]`` is how far beyond ``t`` the
    text can prevent ``t`` from forming; ``after[t]`` how far it can make ``t``
    the left part of an already known merge. A merge (a, b) fails if b is taken
    by an earlier merge to the right, or if b itself does not form.
    """
    inside: dict[str, int] = {}
    after: dict[str, int] = {}
    for left, right in merges:
        reach = max(after.get(right, 0), inside.get(right, 0))
        inside[left + right] = max(inside.get(left + right, 0), reach)
        after[left] = max(after.get(left, 0), _length(right) + reach)
    return max([1, *inside.values(), *after.values()])


@dataclass
class MergeList:
    """A vocabulary and its merges, as read from a tokenizer file."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    lookahead: int
    rules: Tokenizer
    latin_pieces: re.Pattern
    special: dict[str, int]
    specials: re.Pattern | None

    @classmethod
    def from_json(cls, text: str) -> MergeList:
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("only BPE models with word ends are supported")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        return cls(
            ids=model["vocab"],
            ranks={pair: rank for rank, pair in enumerate(merges)},
            lookahead=sufficient_lookahead(merges),
            rules=Tokenizer.from_str(text),
            latin_pieces=re.compile(split.replace(r"\p{L}", _LATIN_LETTERS).replace(r"\p{N}", _LATIN_NUMBERS)),
            special=special,
            specials=re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None,
        )

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word that merges never cross, in byte symbols, by the file's own rules."""
        if _LATIN.fullmatch(word):
            found = self.latin_pieces.findall(word.lower())
            return found if word.isascii() else [p.encode().decode("latin-1").translate(_SYMBOLS) for p in found]
        normal = self.rules.normalizer.normalize_str(word)
        return [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges, lowest rank and then leftmost first, until none fits."""
        rank, symbols = self.ranks.get, list(symbols)
        pairs = [rank(p, _NO_MERGE) for p in zip(symbols, symbols[1:])]
        while pairs and (best := min(pairs)) < _NO_MERGE:
            i = pairs.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank((symbols[i - 1], symbols[i]), _NO_MERGE)
            if i < len(pairs):
                pairs[i] = rank((symbols[i], symbols[i + 1]), _NO_MERGE)
        return symbols


class Encoder:
    """Turns texts into token ids."""

    def __init__(self, merges: MergeList) -> None:
        self.merges = merges
        self.pieces = _Cache(lambda piece: np.fromiter(self.piece(piece), dtype="<u4").tobytes())
        self.words = _Cache(lambda word: b"".join(map(self.pieces.__getitem__, merges.pieces(word))))

    def piece(self, symbols: str) -> Iterator[int]:
        """Ids of one piece of any length, emitted once no further text can change them."""
        ids, keep = self.merges.ids, self.merges.lookahead
        held: list[str] = []
        last = ""
        for start in range(0, len(symbols), _STRIDE):
            fresh = list(symbols[start : start + _STRIDE])
            # The very last symbol of a piece carries the word end, so it waits until the next stride is seen.
            held += [last, *fresh[:-1]] if last else fresh[:-1]
            last = fresh[-1]
            if len(held) <= keep:
                continue
            stable, tokens = len(held) - keep, self.merges.merge(held)
            done = used = 0
            while done < len(tokens) and used + len(tokens[done]) <= stable:
                used += len(tokens[done])
                yield ids[tokens[done]]
                done += 1
            held = held[used:]
        if last:
            for token in self.merges.merge([*held, last + WORD_END]):
                yield ids[token]

    def plain(self, text: str) -> bytes:
        """Ids of a text without special tokens, as little-endian unsigned 32-bit integers."""
        if text.isascii():
            text = text.lower()
        # str.split also splits at four control characters that are not white space here.
        words = re.split("[^\\S\x1c-\x1f]+", text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.merges.specials is None or "<" not in text:
            return self.plain(text)
        parts = self.merges.specials.split(text)
        return b"".join(
            self.merges.special[p].to_bytes(4, "little") if i % 2 else self.plain(p) for i, p in enumerate(parts)
        )


class _Cache(dict):
    """Remembers the ids of short strings; emptied when full, so its memory is bounded."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_ENTRIES:
                self.clear()
            self[text] = ids
        return ids


class Decoder:
    """Turns ids into text as they come.

    ``surface`` gives, in UTF-8, what the file's own rules decode to: without a decoder
    in the file that is each token's symbols, with blanks between tokens.
    ``text`` restores the text: symbols stand for bytes, and a state machine turns bytes into characters,
    keeping the start of a character that a token cuts until the rest arrives. Word ends become blanks.
    """

    def __init__(self, merges: MergeList) -> None:
        by_id = {i: t for t, i in [*merges.ids.items(), *merges.special.items()]}
        tokens = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        byte = {s: bytes([b]) for b, s in _SYMBOLS.items()}
        special = set(merges.special)
        self.coded = [t.encode() for t in tokens]
        self.raw = [
            t.encode() if t in special else b"".join(byte.get(s, b"") for s in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END)
            for t in tokens
        ]

    def surface(self, ids: bytes) -> bytes:
        return b" ".join(map(self.coded.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def text(self, ids: Sequence[int], step: int = 4096) -> Iterator[str]:
        """The text in pieces, each from ``step`` ids. Bytes that are no character become a replacement sign."""
        machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for start in range(0, len(ids), step):
            yield machine.decode(b"".join(map(self.raw.__getitem__, ids[start : start + step])))
        yield machine.decode(b"", final=True)


def _coded(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, columns: str, row: Callable) -> DataFrame:
    """Map each (id, text) to the id and ``row(encoder, decoder, text)``, whose fields ``columns`` declares."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges = MergeList.from_json(spec.value)
        encoder, decoder = Encoder(merges), Decoder(merges)
        for frame in frames:
            out = pd.DataFrame([row(encoder, decoder, text) for text in frame["text"]], index=frame.index)
            yield pd.concat([frame["id"], out], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {columns}"
    return rows.mapInPandas(batches, schema).withColumnRenamed("id", id_col)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and tokens (binary: ids as little-endian unsigned 32-bit integers).

    NULL and empty texts have no tokens. Texts of any length are encoded whole.
    Repeated rows give repeated rows, other columns are ignored, and an empty
    table gives an empty result. Rows are mapped where they lie: no shuffle.
    """
    return _coded(docs, tokenizer_file, id_col, text_col, "tokens binary", lambda e, d, text: {"tokens": e.encode(text)})


def _digests(encoder: Encoder, decoder: Decoder, text: str | None) -> dict:
    ids, restored = encoder.encode(text), hashlib.sha256()
    for piece in decoder.text(np.frombuffer(ids, "<u4").tolist()):
        restored.update(piece.encode())
    return {
        "n_tokens": len(ids) // 4,
        "ids_sha256": hashlib.sha256(ids).hexdigest(),
        "decoded_sha256": hashlib.sha256(decoder.surface(ids)).hexdigest(),
        "restored_sha256": restored.hexdigest(),
        "tokens": ids,
    }


_DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string, restored_sha256 string"


def token_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_documents`, but with n_tokens and the SHA-256 of the ids, of what they decode to by the file's rules, and of the restored text."""

    def row(encoder: Encoder, decoder: Decoder, text: str | None) -> dict:
        out = _digests(encoder, decoder, text)
        del out["tokens"]
        return out

    return _coded(docs, tokenizer_file, id_col, text_col, _DIGESTS, row)


def training_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of :func:`token_digests` and of :func:`encode_documents` together."""
    return _coded(docs, tokenizer_file, id_col, text_col, f"{_DIGESTS}, tokens binary", _digests)
