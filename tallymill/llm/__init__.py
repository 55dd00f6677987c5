"""LLM training data preparation: filtering, deduplication, mixing and tokenization.

Unless documented otherwise, every operator:

- treats null text as an empty string and never truncates long text;
- treats duplicate rows and rows with a null id as separate records;
- returns an empty DataFrame for empty input;
- passes unused columns through, but overwrites any that share a name with an output column.
"""
