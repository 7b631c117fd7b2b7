"""Column expressions: time, text, keywords, tokens and the message format."""
