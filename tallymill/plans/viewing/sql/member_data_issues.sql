-- uses: current_members
WITH checked AS (
    SELECT c.member_id, regexp_replace(age_band, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS band,
           CASE WHEN age NOT BETWEEN 18 AND 120 THEN 'none' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
                WHEN age < 50 THEN '35-49' WHEN age >= 50 THEN '50+' END AS band_of_age,
           [if(c.country IS NULL, 'no country', NULL),
            if(c.plan IS NULL, 'no plan', NULL),
            if(age < 0 OR age > 120, 'impossible age', NULL),
            if(band IN ('18-24', '25-34', '35-49', '50+') AND band <> band_of_age, 'age outside its band', NULL),
            if(tenure_months < 0 OR tenure_months > 600, 'impossible tenure', NULL),
            if(c.signup_date > c.loaded_at, 'signup after delivery', NULL)] AS issues
    FROM current_members AS c JOIN members USING (record_no)
)
SELECT member_id, issue FROM checked, unnest(issues) AS found(issue) WHERE issue IS NOT NULL
