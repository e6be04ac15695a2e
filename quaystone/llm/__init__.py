"""Operators for preparing language-model training data: archives, mixing,
token counts, license scans, chat formatting, duplicate removal, benchmark
decontamination and toxicity scores."""
