"""Operators that prepare training data for language models: search, tokens, chat, mixing, quality, duplicates, language."""
