"""Text preprocessing operators for language model training; see this folder's README.md."""
