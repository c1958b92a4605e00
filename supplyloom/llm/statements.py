"""DuckDB reference queries that compute the expected output of some jobs independently of Spark."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
passages AS (
    SELECT *, count(*) OVER ahead = 20 AS whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT doc_id, place, word,
        whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM passages),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS cut
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

COMMON_LINES = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, (doc_id < keeper) IS TRUE AS cut FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (cut) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

INFILLED_TEXTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, sha256('7:' || doc_id) AS digest,
        [('0x' || digest[i : i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h,
        regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS units, len(units) AS n
    FROM documents),
cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
        coalesce(array_to_string(units[1 : cuts[1]], ''), '') AS head,
        coalesce(array_to_string(units[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1 : n], ''), '') AS tail
    FROM texts)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
        ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""

LETTER_RUNS = r"""
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z\xC0-\xFF]+')) AS run FROM documents)
"""

# Query template: ``occurrences`` must be a subquery that returns one row per word occurrence.
VARIANTS_AMONG = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({occurrences})
    WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
shortened AS (
    SELECT word, place, word[: place - 1] || word[place + 1 :] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)),
pairs AS (
    SELECT a.word, b.word AS near FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened),
best AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS near, max(n) AS most
    FROM pairs JOIN words ON words.word = near WHERE pairs.word != near GROUP BY pairs.word),
formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(most >= 2 * n, near, NULL) AS form, if(most >= 2 * n, most, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

SPELLING_VARIANTS = VARIANTS_AMONG.format(occurrences=LETTER_RUNS)
