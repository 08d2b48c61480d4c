"""Preparing text corpora for language-model training: deduplication, filtering,
source mixing, packing, fingerprints and web archives, as Spark jobs over a
`documents` table (doc_id, text, lang, source, n_chars)."""
