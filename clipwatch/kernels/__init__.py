"""Small NumPy helpers that tasks apply to one file, one clip or one block of frames."""
