"""Operators that turn web pages and documents into training data for language models.

=================  ==========================================  ==============================================
Module             Job                                         Method
=================  ==========================================  ==============================================
``url_filter``     Allow or block pages by URL                 Glob rules in one Shift-And automaton
``main_text``      Extract the main content of a page          Two-pass block rules
``toxicity``       Score documents for toxicity                Class-conditional Kneser-Ney models
``surrogates``     Replace PII and secrets                     Keyed, format-preserving surrogates
``exact_dedup``    Find exact duplicates                       Minimal perfect hash over digests
``near_dedup``     Cluster near-duplicates                     SuperMinHash, banding, exact verification
``repeats``        Remove repeated passages                    Matching statistics on sharded FM-indexes
``line_dedup``     Drop lines that many documents share        Range-sorted hashes, keep bitmaps
``search``         Rank documents for queries                  BM25 by MaxScore with bounds on term pairs
``alignment``      Align the tokens of two tokenizers          Tree reduction over a monoid of fragments
``fingerprints``   Compute text similarity sketches            Consistent weighted sampling
``mixing``         Resample sources to target weights          Whole epochs, then Efraimidis-Spirakis keys
``packing``        Pack tokens into training sequences         Large-item matching, then best fit
=================  ==========================================  ==============================================

``jobs`` applies each to the tables in a data directory. The rest of the library does not depend on this package.
"""
