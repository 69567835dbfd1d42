"""Preparing text corpora for language-model training: cleaning, filtering, deduplication,
mixing, formatting and packing, each as Spark jobs over whole tables."""
