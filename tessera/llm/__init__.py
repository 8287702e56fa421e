"""Corpus preparation for language-model training: near duplicates, repeated passages,
nearest neighbours, licences, personal data, mixing, decontamination, URL rules,
web archives and quality scoring.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to the tables of a data folder.
"""
