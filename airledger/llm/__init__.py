"""Preparation of training corpora for language models: deduplication,
quality filtering, mixing, packing, sharding, token files, language-model
scores and chat records, each as a Spark job over whole tables."""
