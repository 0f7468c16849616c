"""Operations on text corpora: cleaning, de-duplication, scoring, mixing, archives, search."""
