"""Operations on language-model training text: filtering, deduplication, decontamination and mixing."""
