"""Whole jobs: each reads the stored tables under a data folder and returns
its result as a DataFrame, writing the tables and reports it is meant to
produce along the way."""
