-- Every delivery of a valid quote.
SELECT * FROM ($decoded_messages) WHERE reason IS NULL
