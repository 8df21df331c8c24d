-- uses: seconds_per_title, title_names
SELECT title_id, title_name, seconds FROM seconds_per_title JOIN title_names USING (title_id)
