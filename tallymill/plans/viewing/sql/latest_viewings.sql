-- uses: viewing_facts
-- The last delivered version of each viewing, once.
SELECT * FROM viewing_facts QUALIFY row_number() OVER (PARTITION BY viewing_id ORDER BY loaded_at DESC) = 1
