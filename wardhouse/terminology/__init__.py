"""Clinical terminology: value sets, their releases and how well they cover the codes in use."""
