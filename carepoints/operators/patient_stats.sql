-- Patient totals.
SELECT count(*) AS total_patients, count(*) FILTER (WHERE sex = 'M') AS male_count,
       count(*) FILTER (WHERE sex = 'F') AS female_count, count(birthdate) AS with_birthdate
FROM patient
