"""Preparing text corpora for language-model training: cleaning, near-duplicate
search, labelling, mixing and packing of documents, each as Spark jobs."""
