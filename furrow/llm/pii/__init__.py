"""PII detection using a semi-Markov conditional random field and validated regex patterns."""
