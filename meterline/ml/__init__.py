"""The trip duration model: encoding, splitting, fitting, evaluation and explanation."""
