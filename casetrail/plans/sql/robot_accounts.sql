WITH {robots}
SELECT * FROM robots
