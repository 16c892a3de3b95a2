"""Readers and writers: Parquet tables, delimited files, JSON, folders of documents, JDBC and result stores."""
