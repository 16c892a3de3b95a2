"""Extract links, page text and knowledge base documents from a crawler's stored fetches."""
