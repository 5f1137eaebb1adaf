"""The questionnaire jobs, composed from the operators: ingest, explore, prepare, select, train, score."""
