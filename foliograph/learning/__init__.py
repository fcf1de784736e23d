"""Models trained on the corpus: word classes, author disambiguation, collaborator recommendations and topics."""
