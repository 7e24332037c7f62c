"""Machine learning and language model steps: text classification, theme discovery and score effect estimation."""
