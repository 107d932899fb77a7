"""Operations on text corpora: deduplication, filtering, tokens, language, mixing and sharding."""
