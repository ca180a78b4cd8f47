"""Generic DataFrame operators with no power market logic."""
