-- uses: topology_shapes, departments
SELECT dept, feature_no, municipality, if(count(*) = 2, 'both', min(reason)) AS matched_by
FROM (
    SELECT *, unnest([municipality[1], department[1]]) AS dept, unnest(['code', 'property']) AS reason
    FROM topology_shapes
    WHERE doc_name = 'municipios'
) JOIN departments USING (dept)
GROUP BY ALL
