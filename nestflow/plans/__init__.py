"""Query plans composed from the operators: the profile document and the refresh cycles."""
