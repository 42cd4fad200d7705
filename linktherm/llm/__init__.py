"""Operations on text corpora: de-duplication, filtering, mixing, sharding, packing and search."""
