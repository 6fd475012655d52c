SELECT screening_id, race,
       CASE race WHEN 'Caucasian' THEN 1 WHEN 'African-American' THEN 0 END AS race_binary
FROM screenings
