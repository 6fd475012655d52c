WITH proper AS (
    SELECT unnest(['African-American', 'Caucasian', 'Hispanic', 'Asian', 'Native American', 'Other'])
        AS cleaned_race
), cleaned AS (
    SELECT DISTINCT screening_id, person_id, race, cleaned_race
    FROM screenings LEFT JOIN proper
        ON lower(regexp_replace(race, '[^A-Za-z]', '', 'g'))
         = lower(regexp_replace(cleaned_race, '[^A-Za-z]', '', 'g'))
), votes AS (
    SELECT person_id, cleaned_race, count(*) = max(count(*)) OVER (PARTITION BY person_id) AS leads
    FROM cleaned WHERE cleaned_race IS NOT NULL
    GROUP BY person_id, cleaned_race
), persons AS (
    SELECT person_id, count(*) AS n_races,
           if(count(*) FILTER (leads) = 1, min(cleaned_race) FILTER (leads), NULL) AS majority
    FROM votes GROUP BY person_id
)
SELECT screening_id, person_id, race, cleaned_race,
       coalesce(majority, cleaned_race) AS resolved_race, coalesce(n_races > 1, false) AS conflict
FROM cleaned LEFT JOIN persons USING (person_id)
