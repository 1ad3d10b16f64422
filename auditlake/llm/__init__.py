"""Preparing text corpora for language-model training.

Quality, toxicity and licence checks, main-text extraction, fingerprints,
near-duplicate removal for lines and documents, source mixing and
tokenisation.  Each module holds one operator over a DataFrame of documents;
``queries`` applies them to the tables of a folder.
"""
