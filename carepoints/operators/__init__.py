"""Pure DataFrame operators: reports, imports, edits, rosters and patient maintenance."""
