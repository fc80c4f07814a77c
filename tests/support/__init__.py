"""Slow, simple reference implementations used as test oracles. They share no code with the library."""
