WITH split AS (
    SELECT doc_id,
           nullif(lower(trim(source)), '') AS host,
           coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_covered FROM repeated, range(3) steps(step) GROUP BY doc_id
), checked AS (
    SELECT doc_id,
           host,
           len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(words_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(failed)::DOUBLE AS k FROM checked WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT sum(n) AS total,
           sum(k) / total AS mean,
           sum(k * k / n) - total * mean * mean - mean * (1 - mean) * (count(*) - 1) AS excess,
           mean * (1 - mean) * (total - sum(n * n) / total - (count(*) - 1)) AS greatest_excess
    FROM hosts
), verdicts AS (
    SELECT host,
           greatest(2, least(total, CASE WHEN excess > 0 THEN greatest_excess / excess - 1 END)) AS strength,
           (k + mean * strength) / (n + strength) AS host_failure_rate
    FROM hosts, moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept,
       host,
       host_failure_rate,
       coalesce(host_failure_rate, 0) > 0.5 AS host_blocked
FROM checked LEFT JOIN verdicts USING (host)
