"""Operations of a training-data pipeline for language models: scoring,
filtering, de-duplicating, mixing and tokenising text documents."""
