"""Restartable batch jobs that read an input directory and write the tables they change to an output directory.

Jobs can be chained: the output directory of one job is a valid input directory for the next.
"""
