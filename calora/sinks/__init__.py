"""Writers: the result stores, the API export documents and relational tables."""
