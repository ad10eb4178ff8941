"""Batch ETL pipeline: extract and clean the national feeds, build the star schema and load the warehouse."""
