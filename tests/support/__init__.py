"""Test data and slow but simple reference implementations that compute the expected job output."""
