SELECT screening_id, race, sex,
       CASE WHEN race = 'Caucasian' THEN 'privileged'
            WHEN race = 'African-American' OR race = 'Hispanic' AND sex = 'Female'
            THEN 'unprivileged' END AS cohort
FROM screenings
