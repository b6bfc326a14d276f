"""The airline report: 21 numbered questions and the measures used to answer them."""
