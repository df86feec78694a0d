"""Generic DataFrame operators; none of them knows the vaccination schema."""
