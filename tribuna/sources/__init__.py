"""Readers for landed tables, landed API pages and live API fetches."""
