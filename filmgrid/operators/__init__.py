"""DataFrame -> DataFrame operators over film documents, the clean table and the fetch log."""
