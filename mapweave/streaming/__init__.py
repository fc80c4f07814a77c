"""Structured Streaming jobs that incrementally update extracts and tables as files arrive.

Each job stores its checkpoint alongside its tables and can be stopped and resumed at any point with the same result.
"""
