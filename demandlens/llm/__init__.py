"""Operations for preparing training text: cleaning, deduplication and packing."""
