"""DuckDB SQL reference implementations of the catalog queries, used by the tests to verify results.

Decoding and chunking cannot be expressed this way, so they are tested against plain Python instead.
"""

_CHECKED_REQUESTS = r"""
SELECT *, CASE WHEN request_type IN ('delete', 'get') THEN NULL
               WHEN request_type NOT IN ('upload', 'update') THEN 'bad_request_type'
               WHEN file_bytes IS NULL THEN 'no_file'
               WHEN request_type = 'upload' AND coalesce(title, '') = '' THEN 'no_title'
               WHEN doc_type NOT IN ('', 'protocol', 'faq', 'form', 'article', 'other') THEN 'bad_doc_type'
               WHEN suffix NOT IN ('.pdf', '.txt', '.md') THEN 'bad_suffix' END AS reject_reason
FROM (
    SELECT DISTINCT *, coalesce(lower(regexp_extract(substr(filename, 2), '\.[^.]+$')), '') AS suffix
    FROM document_requests
)
"""

VALIDATE_DOCUMENT_FILES = f"""
SELECT request_id, request_type, doc_id, suffix, octet_length(file_bytes) AS size_bytes,
       if(request_type = 'upload', coalesce(nullif(language, ''), 'en'), language) AS language,
       if(request_type = 'upload', coalesce(nullif(doc_type, ''), 'other'), doc_type) AS doc_type, reject_reason
FROM ({_CHECKED_REQUESTS}) WHERE request_type IN ('upload', 'update')
"""

LIST_DOCUMENTS = """
SELECT *, row_number() OVER (ORDER BY updated_at DESC, id) AS list_position, count(*) OVER () AS total
FROM document_catalog
"""

GET_DOCUMENTS = """
SELECT DISTINCT request_id, doc_id, c.id IS NOT NULL AS found, c.* EXCLUDE (id)
FROM document_requests LEFT JOIN document_catalog c ON c.id = doc_id WHERE request_type = 'get'
"""

UPSERT_CATALOG = """
WITH incoming AS (
    SELECT doc_id AS id, filename, title, coalesce(nullif(language, ''), 'en') AS language,
           coalesce(nullif(doc_type, ''), 'other') AS doc_type, 1 AS version, 'pending' AS status, 0 AS chunk_count,
           requested_at AS created_at, requested_at AS updated_at
    FROM document_requests WHERE request_type = 'upload' AND filename IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM document_catalog), 'replaced', 'inserted') AS outcome FROM incoming
UNION ALL
SELECT *, 'kept' FROM document_catalog WHERE id NOT IN (SELECT id FROM incoming)
"""

DELETE_DOCUMENTS = """
SELECT doc_id, found, if(found, chunks, 0) AS deleted_chunks, false AS in_catalog,
       if(found, 0, chunks) AS remaining_chunks
FROM (
    SELECT DISTINCT doc_id, doc_id IN (SELECT id FROM document_catalog) AS found,
           (SELECT count(*) FROM chunk_vectors v WHERE v.doc_id = r.doc_id) AS chunks
    FROM document_requests r WHERE request_type = 'delete'
)
"""

# Processes each document's requests sequentially; a null version means the document does not exist.
APPLY_DOCUMENT_REQUESTS = f"""
WITH RECURSIVE numbered AS (
    SELECT request_id, doc_id, request_type, title, reject_reason,
           row_number() OVER (PARTITION BY doc_id ORDER BY requested_at, request_id) AS turn
    FROM ({_CHECKED_REQUESTS})
),
served(turn, request_id, doc_id, request_type, outcome, version, title) AS (
    SELECT 0::BIGINT, NULL::BIGINT, doc_id, NULL::VARCHAR, NULL::VARCHAR, c.version, c.title
    FROM (SELECT DISTINCT doc_id FROM numbered) LEFT JOIN document_catalog c ON c.id = doc_id
    UNION ALL
    SELECT r.turn, r.request_id, r.doc_id, r.request_type,
           CASE WHEN r.reject_reason IS NOT NULL THEN 'rejected'
                WHEN r.request_type = 'upload' THEN if(s.version IS NULL, 'created', 'exists')
                WHEN s.version IS NULL THEN 'not_found'
                WHEN r.request_type = 'get' THEN 'found'
                ELSE r.request_type || 'd' END AS response,
           CASE response WHEN 'created' THEN 1 WHEN 'updated' THEN s.version + 1
                         WHEN 'deleted' THEN NULL ELSE s.version END,
           CASE response WHEN 'created' THEN r.title WHEN 'updated' THEN coalesce(nullif(r.title, ''), s.title)
                         WHEN 'deleted' THEN NULL ELSE s.title END
    FROM served s JOIN numbered r ON r.doc_id = s.doc_id AND r.turn = s.turn + 1
)
SELECT * EXCLUDE (turn) FROM served WHERE turn > 0
"""

AUDIT_CORPUS = """
SELECT coalesce(id, doc_id) AS doc_id, status, chunk_count, coalesce(len(indexes), 0) AS stored_chunks,
       CASE WHEN id IS NULL THEN 'orphan'
            WHEN status != 'ingested' THEN 'unfinished'
            WHEN stored_chunks != chunk_count THEN 'count_mismatch'
            WHEN coalesce(indexes, []) IS DISTINCT FROM range(stored_chunks) THEN 'index_gap'
            ELSE 'ok' END AS finding
FROM document_catalog
FULL JOIN (SELECT doc_id, list(chunk_index ORDER BY chunk_index) AS indexes FROM chunk_vectors GROUP BY doc_id)
       ON doc_id = id
"""
