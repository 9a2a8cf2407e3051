"""Brute-force Python reference implementations of the jobs and reports. They share no code with the library."""
