"""DataFrame transformations for analysing clicks and paths."""
