"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

    language_id         language identification with Kneser-Ney character models
    jaccard_join        near-duplicate detection with an exact, size-aware join on word shingles
    decontamination     benchmark contamination detection, robust to changed names, numbers and units
    secret_ledger       secret scanning across all file versions, scanning identical content only once
    bpe_lexicon         BPE encoding with a memory-mapped transducer, and decoding
    token_counts        token counting without generating ids
    token_files         token id storage in Simple-8b files
    warc                web archive (WARC) reader and writer
    hilbert_shards      sharding that supports multi-column pruning
    permutation_index   nearest-neighbour search by inner product

`queries` applies each module to the tables in a data directory.
"""
