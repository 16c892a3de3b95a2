"""The help desk knowledge base: a document catalog and text chunks with their embeddings."""
