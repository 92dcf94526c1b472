-- Saved reports whose payload is an array of objects, with those objects.
SELECT * FROM (
    SELECT *, json_extract(try_cast(payload AS JSON), '$[*]') AS objects
    FROM saved_reports
    WHERE json_type(try_cast(payload AS JSON)) = 'ARRAY'
)
WHERE len(list_filter(objects, lambda o: json_type(o) = 'OBJECT')) = len(objects)
