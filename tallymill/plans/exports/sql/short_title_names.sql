-- uses: title_names
SELECT title_id, '"' || if(length(title_name) > 40, title_name[1:37] || '...', title_name) || '"' AS short_name
FROM title_names
