"""Column expressions: tokenizer, word test, amount parser and file decoding."""
