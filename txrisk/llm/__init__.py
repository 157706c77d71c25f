"""Text corpus preprocessing for language model training. The payment jobs do not depend on it."""
