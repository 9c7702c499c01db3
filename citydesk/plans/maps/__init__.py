"""Maps of the most recent city events, with their captions and tooltips."""
