"""Preparation of text corpora for language-model training.

Each module holds one operator, DataFrame in and DataFrame out:

    quality_rules      threshold table compiled into one projection
    url_filter         allow and block rules, then a character language-model ratio
    line_dedup         near-equal lines kept once across the corpus
    near_duplicates    documents grouped by MinHash and exact Jaccard similarity
    decontamination    benchmark passages found with up to a share of edits
    packing            documents packed into fixed-length token sequences
    best_two_fit       documents packed into as few sequences as possible
    toxicity           factorization machine over hashed terms
    quality_model      gradient-boosted trees over document statistics
    chat_format        conversations to templated text with a loss mask
    conversation_repair  cheapest edits that give conversations a legal order
    spelling_variants  words grouped with the spelling they stand for
    token_counts       unigram token counts without building the tokens

``jobs`` applies them to the tables of a folder with production settings.
"""
