"""CSV uploads for the survey and games feeds: typed ingestion, malformed-record quarantine and type inference."""
