"""Batch question answering: knowledge base retrieval, confidence scoring, prompt construction and text-to-SQL."""
