"""What the assistant's exact queries compute, stated in DuckDB SQL. The tests hold the queries to it."""

CHECKED_QUESTIONS = """
SELECT *, CASE WHEN question IS NULL OR length(question) NOT BETWEEN 3 AND 1000 THEN 'bad_question'
               WHEN NOT regexp_full_match(language, '[a-z]{2}') THEN 'bad_language'
               WHEN top_k NOT BETWEEN 1 AND 10 THEN 'bad_top_k' END AS reject_reason
FROM (
    SELECT DISTINCT ON (question_id) * REPLACE (coalesce(language, 'en') AS language, coalesce(top_k, 5) AS top_k)
    FROM questions
)
"""

VALIDATE_QUESTIONS = (
    f"SELECT question_id, language, top_k, reject_reason FROM ({CHECKED_QUESTIONS})"
)

_ACCEPTED = f"SELECT * FROM ({CHECKED_QUESTIONS}) WHERE reject_reason IS NULL"

_VALID_EMBEDDING_PREDICATE = """
len(embedding) = 768 AND len(list_filter(embedding, lambda x: isfinite(x))) = 768
AND len(list_filter(embedding, lambda x: x != 0)) > 0
"""

# The definition by brute force: every usable question's cosine to every usable chunk.
COSINES = f"""
WITH asked AS MATERIALIZED (
    SELECT DISTINCT ON (question_id) question_id, embedding::DOUBLE[768] AS vector FROM questions WHERE {_VALID_EMBEDDING_PREDICATE}
),
stored AS MATERIALIZED (SELECT chunk_id, language, embedding::DOUBLE[768] AS vector FROM chunk_vectors WHERE {_VALID_EMBEDDING_PREDICATE})
SELECT question_id, chunk_id, stored.language AS chunk_language,
       array_cosine_similarity(asked.vector, stored.vector) AS cosine
FROM asked, stored
"""


def _with_payload(ranked: str) -> str:
    return f"""
    SELECT question_id, hit_rank::INTEGER AS hit_rank, chunk_id, coalesce(doc_id, '') AS doc_id,
           coalesce(filename, '') AS filename, coalesce(text, '') AS text, coalesce(chunk_index, 0) AS chunk_index,
           round(cosine, 4) AS similarity_score, coalesce(v.language, 'en') AS language,
           coalesce(doc_type, 'other') AS doc_type
    FROM ({ranked}) JOIN chunk_vectors v USING (chunk_id)
    """


SIMILARITY_TOP_K = _with_payload(f"""
SELECT question_id, chunk_id, cosine,
       row_number() OVER (PARTITION BY question_id ORDER BY cosine DESC, chunk_id) AS hit_rank
FROM ({COSINES})
JOIN (SELECT DISTINCT question_id, language, coalesce(top_k, 5) AS k FROM questions) USING (question_id)
WHERE k BETWEEN 1 AND 10 AND (coalesce(language, '') = '' OR language = chunk_language)
QUALIFY hit_rank <= k
""")

RETRIEVE_WITH_FALLBACK = _with_payload(f"""
WITH pairs AS (SELECT c.*, q.language, q.top_k FROM ({COSINES}) c JOIN ({_ACCEPTED}) q USING (question_id)),
own AS (
    SELECT *, 1 AS search, row_number() OVER (PARTITION BY question_id ORDER BY cosine DESC, chunk_id) AS place
    FROM pairs WHERE language = 'en' OR language = chunk_language QUALIFY place <= top_k
),
english AS (
    SELECT *, 2 AS search, row_number() OVER (PARTITION BY question_id ORDER BY cosine DESC, chunk_id) AS place
    FROM pairs
    WHERE language != 'en' AND chunk_language = 'en'
      AND question_id NOT IN (SELECT question_id FROM own WHERE place = 3)
    QUALIFY place <= top_k
)
SELECT question_id, chunk_id, cosine,
       row_number() OVER (PARTITION BY question_id ORDER BY round(cosine, 4) DESC, search, place) AS hit_rank
FROM (FROM own UNION ALL FROM english) QUALIFY hit_rank <= top_k
""")


def _confidence_sql(hits: str) -> str:
    return f"""
    SELECT question_id, count(hit_rank)::INTEGER AS hit_count,
           max(similarity_score) FILTER (hit_rank = 1) AS best_score,
           CASE WHEN best_score >= 0.82 THEN 'high' WHEN best_score >= 0.72 THEN 'medium' ELSE 'low' END AS confidence,
           confidence = 'low' AS escalate,
           CASE WHEN hit_count = 0 THEN 'No relevant documents found in knowledge base'
                WHEN escalate THEN 'Best match similarity (' || round(best_score::DECIMAL(5,4), 2)
                                   || ') below threshold (0.72)' END AS escalation_reason
    FROM ({_ACCEPTED}) LEFT JOIN {hits} USING (question_id) GROUP BY question_id
    """


SCORE_CONFIDENCE = _confidence_sql(f"({RETRIEVE_WITH_FALLBACK})")

ASSEMBLE_PROMPTS = f"""
SELECT question_id, count(*)::INTEGER AS hit_count,
       'CONTEXT:\n'
       || string_agg('[Source: ' || filename || ', chunk ' || chunk_index || ']\n' || text, '\n\n---\n\n'
                     ORDER BY hit_rank)
       || '\n\nQUESTION:\n' || question AS prompt
FROM ({RETRIEVE_WITH_FALLBACK}) JOIN ({_ACCEPTED}) USING (question_id) GROUP BY question_id, question
"""

# The next two assume the offline model, which replies with the first hit's text.
GENERATE_ANSWERS = f"""
SELECT question_id, count(*)::INTEGER AS hit_count, first(text ORDER BY hit_rank) AS answer, NULL::VARCHAR AS error
FROM ({RETRIEVE_WITH_FALLBACK}) GROUP BY question_id
"""

ANSWER_QUESTIONS = f"""
WITH hits AS MATERIALIZED ({RETRIEVE_WITH_FALLBACK}),
answered AS (
    SELECT question_id, q.language,
           coalesce(
               first(text ORDER BY hit_rank),
               'I don''t have enough information in my knowledge base to answer this question reliably.'
           ) AS answer,
           coalesce(list(struct_pack(doc_id, filename, chunk_index, similarity_score) ORDER BY hit_rank)
                    FILTER (hit_rank IS NOT NULL), []) AS sources,
           answer ILIKE '%I don''t have enough information%' AS declined
    FROM ({_ACCEPTED}) q LEFT JOIN hits USING (question_id) GROUP BY question_id, q.language
)
SELECT question_id, answer, if(declined, 'low', confidence) AS confidence, sources, declined OR escalate AS escalate,
       if(declined, 'LLM indicated insufficient context', escalation_reason) AS escalation_reason, language
FROM answered JOIN ({_confidence_sql("hits")}) USING (question_id)
"""

DOCUMENT_CITATIONS = f"""
SELECT id AS doc_id, title, count(hit_rank) AS hits, count(DISTINCT question_id) AS questions,
       count(*) FILTER (hit_rank = 1) AS first_hits, max(similarity_score) AS best_score
FROM document_catalog LEFT JOIN ({RETRIEVE_WITH_FALLBACK}) h ON h.doc_id = id GROUP BY id, title
"""

FLAG_UNCERTAIN_ANSWERS = """
SELECT DISTINCT question_id, logged_reply ILIKE '%I don''t have enough information%' AS escalate,
       CASE WHEN escalate THEN 'low' END AS forced_confidence,
       CASE WHEN escalate THEN 'LLM indicated insufficient context' END AS escalation_reason
FROM questions WHERE logged_reply IS NOT NULL
"""

EXTRACT_SQL = r"""
SELECT DISTINCT question_id,
       nullif(regexp_extract(regexp_replace(logged_reply, '```(?:sql)?', '', 'gi'), '(?is)select.*?;'), '')
           AS statement,
       regexp_replace(replace(replace(logged_reply, '```sql', ''), '```', ''),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS unfenced
FROM questions WHERE logged_reply IS NOT NULL
"""
