"""Operations on typed template sheets."""
