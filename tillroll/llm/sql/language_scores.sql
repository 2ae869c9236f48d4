WITH worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), grams AS (
    SELECT doc_id, place, word AS one, lag(word) OVER in_turn || ' ' || word AS two,
           lag(word, 2) OVER in_turn || ' ' || lag(word) OVER in_turn || ' ' || word AS three
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
    WINDOW in_turn AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS words,
           count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS ones,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS twos,
           count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS threes
    FROM grams
), scores AS (
    SELECT doc_id, ones, threes,
           CASE WHEN threes > 0 THEN threes / lag(twos) OVER in_turn
                WHEN twos > 0 THEN twos / lag(ones) OVER in_turn * pow(0.4, least(place, 3) - 2)
                ELSE greatest(ones, 0.4) / greatest(words, 1) * pow(0.4, least(place, 3) - 1) END AS score
    FROM counts
    WINDOW in_turn AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
       count(*) FILTER (ones = 0) AS unseen_words, count(*) FILTER (threes > 0) AS full_matches,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
