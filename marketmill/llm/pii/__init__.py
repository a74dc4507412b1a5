"""PII detection and masking using fixed patterns and a skip-chain tagger."""
