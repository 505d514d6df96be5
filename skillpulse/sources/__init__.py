"""Readers and writers: raw vacancies, landed search pages, dictionaries, reports."""
